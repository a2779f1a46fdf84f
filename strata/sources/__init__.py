"""Sources and sinks: table folders, extract, CSV landing format, layers."""
