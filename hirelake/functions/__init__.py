"""Column expressions for text, dates, links, file names and pay."""
