"""DataFrame transformations shared by load jobs and reports."""
