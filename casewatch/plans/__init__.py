"""Jobs and ready-made queries: the batch job, the streaming jobs, and table queries."""
