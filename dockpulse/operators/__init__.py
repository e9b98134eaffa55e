"""DataFrame -> DataFrame transformations: staging, marts, episodes, reports, checks."""
