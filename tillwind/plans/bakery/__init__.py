"""Reports, audits, basket analysis and demand planning for bakery point-of-sale data."""
