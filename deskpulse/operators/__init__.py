"""DataFrame-to-DataFrame operators: cleaning, dimensions, facts, scoring, measures, reports, alerts."""
