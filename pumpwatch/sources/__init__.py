"""Table readers, message sources and sinks."""
