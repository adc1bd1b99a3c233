"""Models trained on listings: rent, area, comuna, segmentation, sale ads and record linkage."""
