"""Query plans: reports, analyses, checks and whole load jobs over the billing star."""
