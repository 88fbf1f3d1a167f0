"""Demand and ride-level models.

Models are fitted with aggregations and scored with joins or column expressions, so both steps scale
like the reports. Only a fixed number of coefficients is collected to the driver.
"""
