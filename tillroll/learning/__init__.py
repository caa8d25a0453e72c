"""Models trained on panel data: line categorization, shopper segmentation and lapse prediction."""
