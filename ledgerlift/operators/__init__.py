"""DataFrame transformations: cleaning, posting, checks and reports."""
