"""DataFrame-in, DataFrame-out operators over bars, panels and pages."""
