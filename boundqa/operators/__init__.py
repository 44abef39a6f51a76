"""DataFrame-to-DataFrame checks: manifest rules, links, geometry, verdicts and reports."""
