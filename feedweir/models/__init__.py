"""Models trained on the posts table and the run log."""
