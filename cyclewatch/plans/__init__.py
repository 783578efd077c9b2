"""End-to-end pipelines that chain operators from input to saved output."""
