"""DataFrame-to-DataFrame operators of the refresh and its reports."""
