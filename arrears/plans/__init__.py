"""Report plans: the interest report and the jobs built on it."""
