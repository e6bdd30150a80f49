"""DataFrame -> DataFrame steps shared by batch queries and streaming jobs."""
