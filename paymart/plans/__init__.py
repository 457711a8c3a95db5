"""The payments domain: cleaned layer, star schema, checks, reports and refresh jobs."""
