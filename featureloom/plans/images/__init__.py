"""Small colour images: descriptors, network embeddings and object recognition."""
