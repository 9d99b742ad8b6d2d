"""DataFrame operators of the prediction job, from log rows to selected pairs."""
