"""DataFrame operators: typing, conforming, the report and the jobs around it."""
