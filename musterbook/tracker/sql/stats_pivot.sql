SELECT DATE '2024-03-30' AS stat_date, *
FROM {{tracker_metrics}}
PIVOT (max(value) FOR metric IN (
    actions, agileboards, attachments, attachments_gb, changegroup, changeitem, customfields,
    dashboards, fieldconfigscheme, fieldlayouts, fieldlayoutschemes, fieldscreens,
    fieldscreenschemes, issuelinktypes, issues, issuetypes, issuetypescreenschemes, plugins,
    projects, roles, statuses, users, users_active, workflows
))
