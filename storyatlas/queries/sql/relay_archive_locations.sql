SELECT row_no, header, link, focus_location FROM placed_news WHERE origin = 'archive'
