"""Load plans: jobs that apply the operators and commit the results to a warehouse."""
