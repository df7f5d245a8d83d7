"""Column expressions evaluated on the executors: text, HTML links and mirror URLs."""
