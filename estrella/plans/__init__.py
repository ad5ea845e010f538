"""The courier warehouse: dimensions, facts, reports, checks and refresh jobs."""
