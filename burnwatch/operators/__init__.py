"""DataFrame -> DataFrame building blocks of the burnout-risk jobs."""
