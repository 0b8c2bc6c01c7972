"""DataFrame to DataFrame operators. Each one takes column names and parameters, never a
dataset's particulars, so the pipelines in ``starloom.plans`` compose them."""
