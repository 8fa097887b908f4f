"""Reviews of underperforming offers and creatives, and of the planned sends that still use them."""
