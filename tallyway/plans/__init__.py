"""Star schema tables and the jobs that load, extend, revise, audit and publish them."""
