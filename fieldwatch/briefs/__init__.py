"""Supporting document retrieval and text generation for research briefs."""
