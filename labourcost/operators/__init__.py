"""DataFrame-to-DataFrame operators of the payroll computation and its reports."""
