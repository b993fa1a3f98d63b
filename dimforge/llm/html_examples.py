"""Small labelled table for the block classifier: made-up pages, each with the blocks that are its main text."""

_LONG = "The river rose by two metres in the night and the lower fields stood under water until the wind turned on Friday."
_NEXT = "Farmers moved their herds to the hill barns while volunteers filled sandbags beside the old stone bridge."
_MID = "Nobody was hurt, the mayor told us, but repairs will last until spring."
_SHORT = "It rained."
_MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>World news</a></li><li><a href='/c'>Sport</a></li></ul>"

LABELLED_PAGES = [
    (f"<body><nav>{_MENU}</nav><div class='ad'>Buy two and get one free this week only.</div><article><h1>Flood</h1><p>{_LONG}</p>"
     f"<p>{_SHORT}</p><p><a href='/x'>Read the full report</a></p><p>{_NEXT}</p></article><footer>All rights reserved by the publisher of this site.</footer>",
     {"Flood", _LONG, _SHORT, "Read the full report", _NEXT}),
    (f"<body><header><p>The valley's own paper since the year of the great fire and the long winter.</p></header><main><h2>Water</h2><p>{_MID}</p><p>Yes.</p>"
     f"<ul><li><a href='/s'>Source</a></li></ul></main><aside><p>{_NEXT}</p></aside>",
     {"Water", _MID, "Yes.", "Source"}),
    (f"<body><div>{_MENU}</div><div><p>{_LONG}</p><p>{_NEXT}</p><p>{_MID}</p></div><div><a href='/i'>Imprint</a></div><div>Copyright</div>",
     {_LONG, _NEXT, _MID}),
    (f"<body><div><a href='/l'>Log in</a> <a href='/r'>Register</a></div><p>{_MID}</p><p>{_LONG}</p><div><a href='/1'>One more story</a></div>"
     f"<div><a href='/2'>{_NEXT}</a></div><div>Share</div>",
     {_MID, _LONG}),
    (f"<body><article><p>{_NEXT}</p><p>Quite so.</p><section id='comments'><p>{_MID}</p><p>Great!</p></section></article>"
     f"<form><p>{_LONG}</p></form><div class='cookie'><p>We store small files on your device to make this page work better for you.</p></div>",
     {_NEXT, "Quite so."}),
    # Names of side pieces: round the whole page, on the article itself, on its header, and on real side pieces.
    (f"<body><div class='layout with-sidebar'><div>{_MENU}</div><p>{_LONG}</p><p>{_MID}</p><p>{_NEXT}</p><div class='sidebar'><p>{_MID} {_SHORT}</p><p>Weather</p></div></div>",
     {_LONG, _MID, _NEXT}),
    (f"<body><div class='page has-sidebar'><article class='post tag-social'><div class='article-header'><h1>Bridge</h1></div><p>{_LONG}</p><p>{_SHORT}</p>"
     f"<div class='related'><p>{_MID}</p><p>More</p></div></article><div id='comments'><article class='comment'><p>{_NEXT}</p><p>Sad.</p></article></div></div>",
     {"Bridge", _LONG, _SHORT}),
    # Pages that end with the article.
    (f"<body><div>{_MENU}</div><article><h1>Flood</h1><p>{_LONG}</p></article>", {"Flood", _LONG}),
    (f"<body><article><h1>Flood</h1><p>{_MID}</p><p>{_SHORT}</p></article>", {"Flood", _MID, _SHORT}),
    (f"<body><div>{_MENU}</div><p>{_LONG}</p><p>{_MID}</p>", {_LONG, _MID}),
    (f"<body><p>{_NEXT}</p>", {_NEXT}),
    (f"<body><article><p>{_SHORT}</p><p>{_LONG}</p><p>Good.</p></article><footer>All rights reserved</footer>", {_SHORT, _LONG, "Good."}),
    (f"<body><article><p>{_MID}</p><p>Good.</p><p>Bye.</p></article><div class='ad'>Buy two and get one free.</div>", {_MID, "Good.", "Bye."}),
    # No article element: headings, short paragraphs and list items belong to the running text round them.
    (f"<body><div>{_MENU}</div><div><h1>Herds</h1><p>{_LONG}</p><h2>On the hill</h2><p>{_NEXT}</p><p>{_SHORT}</p><p>{_MID}</p><ul><li>Sand</li><li>Bags</li><li>Two old boats</li></ul>"
     f"<p>{_LONG} {_SHORT}</p></div><div><a href='/i'>Imprint</a></div><div>Copyright</div><div>All rights reserved</div><div>Version 3</div>",
     {"Herds", _LONG, "On the hill", _NEXT, _SHORT, _MID, "Sand", "Bags", "Two old boats", f"{_LONG} {_SHORT}"}),
    (f"<body><div>Monday</div><div>Cloudy with some showers</div><div>Print edition</div><div>{_MENU}</div><h1>The night of the flood</h1><p>{_MID}</p><p>Why?</p><p>{_NEXT}</p>"
     f"<div><a href='/1'>One more story</a></div><div><a href='/2'>And another one</a></div><p>{_LONG}</p><div>Share</div><div>Print this page</div><div>Terms of use apply</div><div>Made in the valley</div>",
     {"The night of the flood", _MID, "Why?", _NEXT, _LONG}),
]
