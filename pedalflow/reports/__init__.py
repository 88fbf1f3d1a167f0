"""Reports implemented as DataFrame transformations.

``trips`` is always the flattened output of :func:`pedalflow.sources.trips.normalize_trips`. Unless
a function states that it uses deduplicated rides, every input row is counted, and null or unknown
codes are treated as regular values.
"""
