"""Daily change reports: flat reports, the nested tree, the rendered page and JSON documents."""
