"""Site-selection analytics on Spark.

The library turns raw commercial-property feeds (listings, census rows per
property, tract land areas, traffic counts, competitor scrapes and a place-type
taxonomy) into a small warehouse, trains a three-class business-success model
on existing competitors, and scores every candidate property for suitability,
longevity, category fit, market saturation and expected foot traffic.

Every transformation is a DataFrame function; the job functions in
:mod:`sitescope.jobs` wire them to a raw-feed folder and a table store.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
