"""Input table catalog and parsers for raw news and price formats."""
