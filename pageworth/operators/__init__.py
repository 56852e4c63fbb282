"""DataFrame -> DataFrame operators of the page-value analysis."""
