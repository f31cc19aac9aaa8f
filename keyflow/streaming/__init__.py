"""Stream forms of the operators: ordered replay source,
carried snapshots and the runner that drives streams to completion."""
