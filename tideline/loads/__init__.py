"""Jobs that modify warehouse tables. Each job can be interrupted at any point and safely rerun."""
