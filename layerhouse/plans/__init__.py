"""The sales warehouse: silver and gold builds, reports, quality suites and loads."""
