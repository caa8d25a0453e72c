"""Market share, penetration, price, shopper and weighting analytics on the purchase fact table."""
