"""Item similarity, item-based recommendations and evaluation metrics."""
