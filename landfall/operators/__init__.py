"""DataFrame-to-DataFrame building blocks of the load job and its reports."""
