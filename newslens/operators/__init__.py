"""DataFrame -> DataFrame operators over articles, comments and keywords."""
