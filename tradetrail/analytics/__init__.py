"""Full-history analytics on amendments, holdings, prices, networks and the market."""
