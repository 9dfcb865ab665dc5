"""Column-level building blocks: text, list literals, HTML and labels."""
