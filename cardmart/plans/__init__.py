"""Jobs that write data: warehouse loads, incremental updates, reports and exports."""
