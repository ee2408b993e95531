"""DataFrame -> DataFrame operators: routing, cleaning, lookups, marts, reports and checks."""
