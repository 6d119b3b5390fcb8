"""General DataFrame operators; named queries in ``tallyframe.plans`` compose them."""
