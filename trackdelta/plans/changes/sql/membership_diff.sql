-- uses: memberships_added, memberships_deleted
FROM memberships_added UNION ALL FROM memberships_deleted
