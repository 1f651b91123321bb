"""DataFrame-to-DataFrame operators, one module per area: the validation gate,
quality monitoring, audits, table constraints, reconciliation, servicing, the
journal, portfolio analytics, the risk scorecard, KPIs and the history load."""
