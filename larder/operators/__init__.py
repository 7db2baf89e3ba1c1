"""DataFrame-to-DataFrame operators: refinement, conformance and feed handling."""
