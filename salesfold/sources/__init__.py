"""Sources and sinks: landing folders of sales files, saved totals text, reports."""
