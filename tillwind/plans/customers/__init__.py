"""The customer-360 view and analyses of its underlying star schema."""
