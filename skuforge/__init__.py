"""skuforge: crawl captures to a clean product catalog, as Spark DataFrame jobs.

The package turns captured sitemaps, product-API responses, frontier events and
worker attempt logs into a deduplicated product catalog plus the operational
reports a crawl team needs (queue state, failure rates, proxy health).  Every
job is a ``DataFrame -> DataFrame`` function, so the same code serves batch
jobs, Structured Streaming micro-batches and tests.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
