"""DataFrame-level operators: the gate, duplicate handling, reports and generators."""
