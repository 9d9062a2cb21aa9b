SELECT * EXCLUDE (subject) FROM share_slices WHERE subject = 'game'
