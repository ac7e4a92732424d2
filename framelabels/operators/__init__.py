"""DataFrame -> DataFrame building blocks of the exports and reports."""
