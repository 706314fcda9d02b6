"""Shipment-level statistical models of first-attempt success and breach risk."""
