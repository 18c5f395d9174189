"""Graph analysis of authors, papers, repositories and tags."""
