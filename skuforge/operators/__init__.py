"""DataFrame operators of the crawl pipeline, one module per concern."""
