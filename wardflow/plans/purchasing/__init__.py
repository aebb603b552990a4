"""Equipment purchasing: orders awaiting delivery and the handling of brands that fail their evaluation."""
