"""Report runs: table builds in dependency order, refresh jobs and the named queries."""
