-- uses: workspace_summary
FROM workspace_summary
