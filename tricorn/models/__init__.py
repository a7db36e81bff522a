"""Models trained on degree and triangle features."""
