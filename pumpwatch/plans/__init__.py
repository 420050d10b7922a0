"""Named jobs over the archive and feed tables; each takes (spark, root)."""
